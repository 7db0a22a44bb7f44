-- The bar date of the default run.
SELECT DATE '2024-06-26' AS day
