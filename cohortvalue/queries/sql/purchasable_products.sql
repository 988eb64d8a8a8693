SELECT sku AS product_name, if(isnan(price), NULL, price) AS price FROM product_dim WHERE is_purchasable
