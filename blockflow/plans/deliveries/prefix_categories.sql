SELECT category, unnest(prefixes) AS prefix
FROM (VALUES
    ('Maintenance', ['445', '455', '458', '459', '811', '812', '813']),
    ('Health', ['456', '621', '622', '623', '624']),
    ('Education', ['611']),
    ('Recreation', ['711', '712', '713']),
    ('Dining', ['722'])
) AS taxonomy(category, prefixes)
