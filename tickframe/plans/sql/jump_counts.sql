-- Up, down and jump-row counts per active contract and file.
SELECT file_id, symbol, count(up) AS n_up, count(down) AS n_down, count(*) AS n_rows FROM ({jump_ticks}) GROUP BY ALL
