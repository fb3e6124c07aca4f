SELECT *, [Year::DOUBLE, Month::DOUBLE, Quantity::DOUBLE, Pct::DOUBLE] AS features
FROM registrations
WHERE Year IS NOT NULL AND Month IS NOT NULL AND Quantity IS NOT NULL AND Pct IS NOT NULL AND NOT isnan(Pct)
