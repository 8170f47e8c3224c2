-- One row per distinct customer row, with nested accounts and their statistics.
SELECT * FROM rollup_rows
