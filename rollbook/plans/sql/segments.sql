-- The segment code of each mask of delivery modes.
SELECT * FROM (VALUES (1, '2'), (2, '4'), (3, '6'), (4, '1'), (5, '3'), (6, '5'), (7, '7'))
    AS segments (mode_mask, segment)
