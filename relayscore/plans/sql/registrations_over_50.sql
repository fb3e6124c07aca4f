SELECT * FROM registrations WHERE Quantity > 50
