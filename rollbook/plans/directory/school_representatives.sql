SELECT sid,
       coalesce(upper(mla_seat[1]) || lower(mla_seat[2:]), 'Not available') AS mla_constituency,
       coalesce(upper(mla_member[1]) || lower(mla_member[2:]), 'Not available') AS mla_rep,
       coalesce(upper(mp_seat[1]) || lower(mp_seat[2:]), 'Not available') AS mp_constituency,
       coalesce(upper(mp_member[1]) || lower(mp_member[2:]), 'Not available') AS mp_rep
FROM (
    SELECT sid, mla.constituency AS mla_seat, mla.rep || ' (' || mla.party || ')' AS mla_member,
           mp.constituency AS mp_seat, mp.rep || ' (' || mp.party || ')' AS mp_member
    FROM schools
    WHERE mla IS NOT NULL AND mp IS NOT NULL
)
