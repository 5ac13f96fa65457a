WITH orders AS (
    SELECT order_num, any_value(order_id) AS order_id, sum(amount) AS amount
    FROM $order_lines
    GROUP BY order_num
),
teams AS (
    SELECT order_num, list(DISTINCT salesperson_id) AS members
    FROM $silver_bridge_salesperson
    WHERE salesperson_id IN (SELECT salesperson_id FROM $silver_salesperson)
    GROUP BY order_num
),
shares AS (
    SELECT
        order_id,
        amount,
        coalesce(len(members), 1) AS team_size,
        unnest(coalesce(members, [NULL])) AS salesperson_id
    FROM orders
    LEFT JOIN teams USING (order_num)
)
SELECT
    salesperson_id,
    count(order_id) AS order_count,
    count(order_id) FILTER (team_size > 1) AS shared_orders,
    sum(amount) AS touched_amount,
    sum(amount / team_size) AS credited_amount
FROM shares
GROUP BY salesperson_id
