-- Each employee's safety cards reduced to one access code and label.
WITH held AS (
    SELECT employee_id, len(cards) > 0 AS has_cards, cards[-1].area_of_validity AS last_area,
        list_sort(list_distinct([a.short_name FOR a IN flatten([c.approvals FOR c IN cards])])) AS names,
        contains(last_area, 'Lærling trinn 1') AS apprentice
    FROM safety_cards
), levels AS (
    SELECT *, CASE
        WHEN list_contains(names, 'LfS') THEN ['LfS', 'Leder for sikkerhet']
        WHEN list_contains(names, 'AfA') THEN ['AfA', 'Ansvarlig for arbeid']
        WHEN list_contains(names, 'GP2') THEN ['GP2', 'Godkjent som person nr.2']
        WHEN list_contains(names, 'AT') THEN ['AT', if(apprentice, 'Lærling trinn 1', 'Adgangstillatelse')]
        WHEN apprentice THEN ['GP1', 'Lærling trinn 1']
        WHEN has_cards THEN ['', ''] END AS access
    FROM held
)
SELECT employee_id, if(has_cards, coalesce(array_to_string(names, ','), ''), NULL) AS approvals, last_area,
    access[1] AS access_group_short, access[2] AS access_group_name
FROM levels
