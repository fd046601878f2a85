nullif(nullif(try_cast(({column})::VARCHAR AS DOUBLE), 'inf'::DOUBLE), '-inf'::DOUBLE)
