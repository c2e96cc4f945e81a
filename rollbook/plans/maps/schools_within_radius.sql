-- uses: school_distances
SELECT id AS bid, sid, km FROM school_distances WHERE owner = 'boundary' AND km <= 2
