WITH kept AS (
    SELECT path, (count(*) OVER earlier)::INT AS eval_no, model, number AS loss
    FROM $_log_lines
    WHERE contains(line, '*** Average batch loss on the Validation set:')
    WINDOW earlier AS (PARTITION BY path ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    QUALIFY number < coalesce(min(number) OVER earlier, 'Infinity')
)
SELECT *, eval_no = max(eval_no) OVER (PARTITION BY path) AS is_final FROM kept
