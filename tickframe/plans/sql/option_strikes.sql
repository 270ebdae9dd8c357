-- Listed strikes of each file's front expiry.
SELECT file_id, strike, count(DISTINCT symbol) FILTER (WHERE kind = 'C') AS n_calls,
       count(DISTINCT symbol) FILTER (WHERE kind = 'P') AS n_puts
FROM ({option_front_ticks}) WHERE strike IS NOT NULL GROUP BY ALL
