SELECT path, eval_no, label, prediction, n, round_even(n / nullif(row_sum, 0) * 100, 0) / 100 AS row_share,
       CASE WHEN label = prediction
            THEN round_even((1 - (column_sum - n) / nullif(total - row_sum, 0)) * 100, 0) / 100 END AS tnr
FROM $_printed_cells
