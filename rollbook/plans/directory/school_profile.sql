-- uses: school_path
SELECT sid, p.name, l1_name, l2_name, l3_name, btype, s.status = 0 AS closed,
       coalesce(upper(s.cat[1]) || lower(s.cat[2:]), '-') AS cat,
       coalesce(upper(s.sex[1]) || lower(s.sex[2:]), '-') AS sex,
       coalesce(upper(s.moi[1]) || lower(s.moi[2:]), 'Kannada') AS moi,
       coalesce(upper(s.mgmt[1]) || lower(s.mgmt[2:]), '-') AS mgmt,
       coalesce(upper(s.dise_code[1]) || lower(s.dise_code[2:]), '-') AS dise_code,
       coalesce(upper(s.address[1]) || lower(s.address[2:]), '-') AS address,
       coalesce(upper(s.area[1]) || lower(s.area[2:]), '-') AS area,
       coalesce(upper(s.pincode[1]) || lower(s.pincode[2:]), '-') AS pincode,
       coalesce(upper(s.landmark[1]) || lower(s.landmark[2:]), '-') AS landmark,
       coalesce(upper(s.instidentification[1]) || lower(s.instidentification[2:]), '-') AS instidentification,
       coalesce(upper(s.instidentification2[1]) || lower(s.instidentification2[2:]), '-') AS instidentification2,
       coalesce(upper(s.bus[1]) || lower(s.bus[2:]), '-') AS bus
FROM school_path p
JOIN schools s USING (sid)
