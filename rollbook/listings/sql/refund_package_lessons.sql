-- The held lessons between each number of lessons bought and refunded.
SELECT * EXCLUDE (kind) FROM (${package_lessons}) WHERE kind = 'refund'
