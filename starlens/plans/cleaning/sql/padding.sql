-- The characters that trimming removes: Unicode white space and U+001C to U+001F.
SELECT string_agg(chr(code::INT), '') AS characters
FROM range(1, 12289) AS codes(code)
WHERE regexp_full_match(chr(code::INT), '[\t-\r\x1c-\x1f\x85\p{Z}]')
