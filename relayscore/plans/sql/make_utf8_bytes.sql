SELECT Make, encode(Make) AS payload FROM registrations
