SELECT doc_id,
    len(list_filter(
        regexp_extract_all(
            coalesce(text, ''),
            '(?i:password|passwd|secret|token|api_?key)["'']? *[:=] *["'']?([A-Za-z0-9+/_.=-]+)',
            1
        ),
        lambda found: length(found) >= 8
    )) AS n_assign,
    len(regexp_extract_all(coalesce(text, ''), 'AKIA[A-Z0-9]{12,}')) AS n_access,
    len(regexp_extract_all(coalesce(text, ''), '[0-9a-f]{32,}')) AS n_hex
FROM documents
