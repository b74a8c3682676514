-- The unquoted fields of a CSV record.
list_transform(
    regexp_extract_all(',' || $ARG, ',("(?:[^"]|"")*"[^,]*|[^,]*)', 1),
    lambda f: CASE WHEN starts_with(f, '"')
                   THEN replace(regexp_extract(f, '^"((?:[^"]|"")*)"', 1), '""', '"')
                        || regexp_replace(f, '^"(?:[^"]|"")*"', '')
                   ELSE f END)
