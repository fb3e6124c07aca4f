SELECT *, Quantity AS label FROM registrations
