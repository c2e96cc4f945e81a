-- uses: story_answers
SELECT sid, qtext, count(*) AS answers,
       if(count_if(lower(answer) NOT IN ('yes', 'available and functional', 'available but not functional')) = 0,
          'Yes', 'No or Not known') AS verdict
FROM story_answers
WHERE sid IS NOT NULL
GROUP BY sid, qtext
