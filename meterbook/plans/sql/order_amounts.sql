WITH o AS (
    SELECT *, CASE upper(trim(currency)) WHEN 'JPY' THEN 0 WHEN 'KWD' THEN 3 ELSE 2 END AS digits FROM payment_orders
), f AS (
    SELECT *, CASE WHEN fee_rate <= 0 THEN 0 ELSE ceil(amount * fee_rate / 100 * pow(10, digits)) / pow(10, digits) END AS fee FROM o
)
SELECT id, CAST(digits AS INTEGER) AS digits, fee, amount + fee AS payable, round(amount, 2) AS credited FROM f
