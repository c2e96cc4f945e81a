-- The values that each coded column accepts, as text.
SELECT *
FROM (
    VALUES ('category', ['High School', 'Others', 'Pri. with U.Pri.', 'Pri. with UP', 'Pri. with UP, Sec/HS',
                         'Primary', 'U Primary only']),
           ('hierarchy', ['1', '2', '3']),
           ('intake', ['Boys', 'Co-ed', 'Girls']),
           ('language', ['Bengali', 'English', 'English and Hindi', 'English and Marathi', 'English, Telugu and Urdu',
                         'Gujarathi', 'Hindi', 'Kannada', 'Konkani', 'Malayalam', 'Marathi', 'Multi lng', 'Nepali',
                         'Not known', 'Oriya', 'Other', 'Sanskrit', 'Sindhi', 'Tamil', 'Telugu', 'Urdu']),
           ('level', ['9', '10', '11', '12', '13', '14', '15']),
           ('management', ['Central Govt.', 'Department of Education', 'Others', 'Pvt. Unaided']),
           ('sex', ['female', 'male'])
) AS lists (list, allowed)
