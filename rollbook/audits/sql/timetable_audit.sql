-- Classes whose timetable disagrees with their plan.
WITH plans AS (
    SELECT city_id, cla_id, greatest(max(total_cuc_cnt), 0) AS planned FROM dw_class GROUP BY ALL
), lessons AS (
    SELECT *, CASE WHEN regexp_full_match(cuc_date, '\d{4}-\d\d-\d\d')
        AND try_cast(cuc_date AS DATE) >= DATE '0001-01-01' THEN try_cast(cuc_date AS DATE)
    END AS held_on
    FROM dw_curriculum
), numbers AS (
    SELECT city_id, cla_id, cuc_no, count(*) AS copies, min(held_on) AS held_on
    FROM lessons WHERE cuc_no IS NOT NULL GROUP BY ALL
), repeats AS (
    SELECT city_id, cla_id, count(*) AS repeated FROM numbers WHERE copies > 1 GROUP BY ALL
), backwards AS (
    SELECT city_id, cla_id, count(*) AS reversed
    FROM (
        SELECT * FROM numbers WHERE held_on IS NOT NULL
        QUALIFY held_on < lag(held_on) OVER (PARTITION BY city_id, cla_id ORDER BY cuc_no)
    )
    GROUP BY ALL
), faults AS (
    SELECT city_id, cla_id, planned,
        planned - count(DISTINCT cuc_no) FILTER (cuc_no BETWEEN 1 AND planned) AS missing_numbers,
        coalesce(max(repeated), 0) AS repeated_numbers,
        count(cuc_id) FILTER (cuc_no IS NULL OR cuc_no < 1 OR cuc_no > planned) AS stray_rows,
        count(cuc_id) FILTER (held_on IS NULL) AS undated_rows,
        coalesce(max(reversed), 0) AS reversals
    FROM plans
    LEFT JOIN lessons USING (city_id, cla_id)
    LEFT JOIN repeats USING (city_id, cla_id)
    LEFT JOIN backwards USING (city_id, cla_id)
    GROUP BY city_id, cla_id, planned
)
SELECT * FROM faults
WHERE missing_numbers + repeated_numbers + stray_rows + undated_rows + reversals > 0
