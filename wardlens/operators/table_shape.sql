-- Row and column counts.
SELECT COUNT(*)::BIGINT AS n_rows, 19::INTEGER AS n_columns FROM encounters
