-- staged_products as stored
SELECT i, j, v FROM staged_products
