-- The refunds of a known type with a real time.
SELECT *, left(refund_time, 19) AS moment FROM dw_stu_ret_info
WHERE ret_cla_type IN ('1', '2')
    AND regexp_matches(refund_time, '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
        AND try_cast(left(refund_time, 10) AS DATE) >= DATE '0001-01-01'
