-- All report rows of each teacher and tutor, as one comparable list.
SELECT tea_city_id, tea_id, max(tea_cuc_amounts) AS lessons, list_sort(list(report)) AS entries
FROM (${staff_report}) AS report
GROUP BY ALL
