-- The JSON objects in `content`, or null unless it is an array of objects or a lone object.
CASE WHEN NOT json_valid(content) THEN NULL
     WHEN json_type(content) = 'OBJECT' THEN [content::JSON]
     WHEN json_type(content) = 'ARRAY' AND list_has_all(['OBJECT'], json_type(content, '$[*]'))
     THEN json_extract(content, '$[*]')
END
