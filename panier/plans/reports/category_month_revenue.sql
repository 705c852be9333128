-- Tax-inclusive revenue, orders and products per product category and month,
-- over the warehouse tables pos_order_detail and product.
SELECT p.category_name AS category,
       d.month AS month,
       sum(d.price_subtotal_incl) AS revenue,
       count(DISTINCT d.pos_order_id) AS orders,
       count(DISTINCT d.product_id) AS products
FROM pos_order_detail d
JOIN product p ON p.id = d.product_id
GROUP BY p.category_name, d.month
