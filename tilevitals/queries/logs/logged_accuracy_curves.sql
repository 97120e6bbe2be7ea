WITH lines AS (
    SELECT *, last_value(if(regexp_full_match(line, 'Epoch: \d{1,9}, Step: \d{1,9}'), line, NULL) IGNORE NULLS)
                  OVER (PARTITION BY path ORDER BY line_no) AS heading
    FROM $_log_lines
    WHERE contains(string_split(path, '/')[-1], '.txt')
)
SELECT path, (count(*) OVER earlier)::INT AS eval_no,
       regexp_extract_all(heading, '\d+')[1]::INT AS epoch, regexp_extract_all(heading, '\d+')[2]::INT AS step,
       number AS accuracy, coalesce(number > greatest(0, max(number) OVER earlier), false) AS improved
FROM lines
WHERE contains(line, '*** Accuracy on the Validation set:')
WINDOW earlier AS (PARTITION BY path ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
