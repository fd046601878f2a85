CASE
    WHEN regexp_full_match({column}, '\d{4}-\d\d-\d\d(T\d\d:\d\d:\d\d(\.\d+)?)?')
        THEN try_cast({column} AS TIMESTAMP)
    WHEN regexp_full_match({column}, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)')
        THEN timezone('UTC', try_cast({column} AS TIMESTAMPTZ))
END
