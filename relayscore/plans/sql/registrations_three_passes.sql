SELECT * FROM registrations
UNION ALL SELECT * FROM registrations
UNION ALL SELECT * FROM registrations
