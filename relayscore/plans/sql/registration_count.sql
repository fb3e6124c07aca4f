SELECT count(*) AS n FROM registrations
