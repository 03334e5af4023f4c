WITH s AS (SELECT *, row_number() OVER () AS _ord FROM asmt_sale),
m AS (SELECT *, max(RecordingDate) OVER (PARTITION BY RowID ORDER BY SaleSeqNum, _ord ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev FROM s),
g AS (SELECT RowID, count(*) AS sales, count(SaleSeqNum) AS seqs, min(SaleSeqNum) AS lo, max(SaleSeqNum) AS hi,
        count(DISTINCT SaleSeqNum) AS ds, max(CASE WHEN RecordingDate < prev THEN 1 ELSE 0 END) AS back
      FROM m GROUP BY RowID),
p AS (SELECT RowID, sales, CASE WHEN seqs < sales THEN 'null_seq'
        WHEN NOT (lo = 1 AND hi = sales AND ds = sales) THEN 'not_1_to_n'
        WHEN back = 1 THEN 'date_order' END AS problem FROM g)
SELECT * FROM p WHERE problem IS NOT NULL
