WITH valid AS (
  SELECT DISTINCT order_id, status, happened_at FROM order_updates
  WHERE happened_at IS NOT NULL AND status IN ('placed', 'paid', 'delivered', 'canceled')
)
SELECT order_id, row_number() OVER steps AS step, status, happened_at AS valid_from, lead(happened_at) OVER steps AS valid_to
FROM valid
WINDOW steps AS (PARTITION BY order_id ORDER BY happened_at,
                 list_position(['placed', 'paid', 'delivered', 'canceled'], status))
