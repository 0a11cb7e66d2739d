-- Every site with the layout that its settings choose, which is null if it is unknown.
SELECT s.*, l.layout, l.names
FROM proxy_sites s
LEFT JOIN ($layout_fields) l
    ON l.layout = if(s.new_schema IS NULL, s.base_layout, 'B_V3')
    AND l.extra_field = (s.new_schema IS NULL AND s.magic_space IS NOT NULL)
