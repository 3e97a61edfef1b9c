-- Place names in the order in which they are tried, with their countries.
SELECT * FROM (VALUES
    (1, 'California', 'US'), (2, 'Napa', 'US'), (3, 'Sonoma', 'US'),
    (4, 'Oregon', 'US'), (5, 'Washington', 'US'), (6, 'Willamette', 'US'),
    (7, 'France', 'France'), (8, 'Bordeaux', 'France'), (9, 'Burgundy', 'France'),
    (10, 'Champagne', 'France'), (11, 'Rhône', 'France'), (12, 'Loire', 'France'),
    (13, 'Italy', 'Italy'), (14, 'Tuscany', 'Italy'), (15, 'Sicily', 'Italy'), (16, 'Piedmont', 'Italy'),
    (17, 'Spain', 'Spain'), (18, 'Rioja', 'Spain'), (19, 'Ribera', 'Spain'),
    (20, 'Germany', 'Germany'), (21, 'Australia', 'Australia'), (22, 'Portugal', 'Portugal'),
    (23, 'Argentina', 'Argentina'), (24, 'Chile', 'Chile'), (25, 'South Africa', 'South Africa')
) AS keywords(place, keyword, country)
