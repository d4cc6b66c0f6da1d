"""Reference SQL (DuckDB) for the evaluation jobs, used to test them.

Counts at a threshold are taken by comparing every scored row with every
distinct score of its run, and the ROC area by comparing every positive with
every negative, so the statements share nothing with the running sums of the
Spark jobs.
"""

from __future__ import annotations

SCORED_CTE = """
scored AS (SELECT run_id, label, probability FROM window_scores WHERE probability IS NOT NULL),
totals AS (
  SELECT run_id, count(*) AS n, count_if(label = 1) AS positives, count_if(label <> 1) AS negatives
  FROM scored GROUP BY run_id
),
points AS (
  SELECT t.run_id, t.threshold,
         count_if(s.label = 1 AND s.probability >= t.threshold) AS tp,
         count_if(s.label <> 1 AND s.probability >= t.threshold) AS fp
  FROM (SELECT DISTINCT run_id, probability AS threshold FROM scored) t
  JOIN scored s USING (run_id)
  GROUP BY t.run_id, t.threshold
),
sweep AS (
  SELECT p.run_id, p.threshold, p.tp, p.fp, o.positives - p.tp AS fn, o.negatives - p.fp AS tn,
         p.tp / (p.tp + p.fp) AS precision,
         CASE WHEN o.positives > 0 THEN p.tp / o.positives ELSE 0e0 END AS recall,
         CASE WHEN o.positives > 0 THEN 2e0 * p.tp / (p.tp + p.fp + o.positives) ELSE 0e0 END AS f1,
         o.positives
  FROM points p JOIN totals o USING (run_id)
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(c.strip() for c in ctes)


APPLY_THRESHOLD_SQL = """
SELECT score_id, CASE WHEN probability >= 0.3593e0 THEN 1 ELSE 0 END AS prediction
FROM window_scores WHERE probability IS NOT NULL"""

CONFUSION_CTE = """
confusion AS (
  SELECT run_id,
         count_if(probability < 0.5e0 AND label <> 1) AS tn,
         count_if(probability >= 0.5e0 AND label <> 1) AS fp,
         count_if(probability < 0.5e0 AND label = 1) AS fn,
         count_if(probability >= 0.5e0 AND label = 1) AS tp
  FROM window_scores WHERE probability IS NOT NULL GROUP BY run_id
)"""

CONFUSION_MATRIX_SQL = f"""{_with(CONFUSION_CTE)}
SELECT run_id, tn::BIGINT AS tn, fp::BIGINT AS fp, fn::BIGINT AS fn, tp::BIGINT AS tp FROM confusion"""


def _div(a: str, b: str) -> str:
    return f"CASE WHEN ({b}) <> 0 THEN ({a}) / ({b}) ELSE 0e0 END"


CLASSIFICATION_REPORT_SQL = f"""{_with(CONFUSION_CTE)},
per_class AS (
  SELECT run_id,
         {_div('tn::DOUBLE', 'tn + fn')} AS p0, {_div('tn::DOUBLE', 'tn + fp')} AS r0,
         {_div('tp::DOUBLE', 'tp + fp')} AS p1, {_div('tp::DOUBLE', 'tp + fn')} AS r1,
         tn + fp AS s0, tp + fn AS s1, {_div('(tp + tn)::DOUBLE', 'tp + tn + fp + fn')} AS acc
  FROM confusion
),
f AS (
  SELECT *, {_div('2 * p0 * r0', 'p0 + r0')} AS f0, {_div('2 * p1 * r1', 'p1 + r1')} AS f1, s0 + s1 AS n
  FROM per_class
)
SELECT run_id, '0' AS row_name, p0 AS precision, r0 AS recall, f0 AS f1, s0::BIGINT AS support FROM f
UNION ALL SELECT run_id, '1', p1, r1, f1, s1::BIGINT FROM f
UNION ALL SELECT run_id, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n::BIGINT FROM f
UNION ALL SELECT run_id, 'weighted avg', {_div('p0 * s0 + p1 * s1', 'n')}, {_div('r0 * s0 + r1 * s1', 'n')},
                 {_div('f0 * s0 + f1 * s1', 'n')}, n::BIGINT FROM f
UNION ALL SELECT run_id, 'accuracy', acc, acc, acc, n::BIGINT FROM f"""

PR_CURVE_SQL = f"""{_with(SCORED_CTE)}
SELECT run_id, threshold, tp::BIGINT AS tp, fp::BIGINT AS fp, tp / (tp + fp) AS precision,
       CASE WHEN positives > 0 THEN tp / positives END AS recall
FROM sweep
UNION ALL
SELECT run_id, CAST(NULL AS DOUBLE), 0::BIGINT, 0::BIGINT, 1e0, 0e0 FROM totals"""

THRESHOLD_SWEEP_SQL = f"""{_with(SCORED_CTE)}
SELECT run_id, threshold, precision, recall, f1 FROM sweep"""

AUC_CTE = """
roc AS (
  SELECT o.run_id,
         CASE WHEN o.positives > 0 AND o.negatives > 0 THEN
           (SELECT sum(CASE WHEN p.probability > q.probability THEN 1e0
                            WHEN p.probability = q.probability THEN 0.5e0 ELSE 0e0 END)
            FROM scored p JOIN scored q ON p.run_id = q.run_id
            WHERE p.run_id = o.run_id AND p.label = 1 AND q.label <> 1) / (o.positives * o.negatives)
         END AS roc_auc
  FROM totals o
),
pr_points AS (
  SELECT run_id, threshold, recall, precision FROM sweep WHERE positives > 0
  UNION ALL
  SELECT run_id, CAST('Infinity' AS DOUBLE), 0e0, 1e0 FROM totals WHERE positives > 0
),
pr AS (
  SELECT run_id, sum((recall - prev_r) * (precision + prev_p) / 2) AS pr_auc
  FROM (
    SELECT *, lag(recall) OVER w AS prev_r, lag(precision) OVER w AS prev_p
    FROM pr_points WINDOW w AS (PARTITION BY run_id ORDER BY threshold DESC)
  ) WHERE prev_r IS NOT NULL
  GROUP BY run_id
),
aucs AS (
  SELECT o.run_id, r.roc_auc, p.pr_auc FROM totals o JOIN roc r USING (run_id) LEFT JOIN pr p USING (run_id)
)"""

AUC_SCORES_SQL = f"""{_with(SCORED_CTE, AUC_CTE)}
SELECT run_id, roc_auc, pr_auc FROM aucs"""

BEST_F1_CTE = """
best AS (
  SELECT run_id, threshold, precision, recall, f1 FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY f1 DESC, threshold ASC) AS rk FROM sweep
  ) WHERE rk = 1
)"""

BEST_F1_THRESHOLD_SQL = f"""{_with(SCORED_CTE, BEST_F1_CTE)}
SELECT run_id, threshold, precision, recall, f1 FROM best"""

RECALL_CTE = """
recall_pick AS (
  SELECT o.run_id, s.threshold IS NOT NULL AS found, s.threshold, s.precision,
         coalesce(s.recall, (SELECT max(recall) FROM sweep m WHERE m.run_id = o.run_id)) AS recall,
         s.f1, s.tp::BIGINT AS tp, s.fp::BIGINT AS fp, s.fn::BIGINT AS fn, s.tn::BIGINT AS tn
  FROM totals o
  LEFT JOIN (
    SELECT * FROM (
      SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY threshold DESC) AS rk
      FROM sweep WHERE recall >= 0.8e0
    ) WHERE rk = 1
  ) s USING (run_id)
)"""

RECALL_FLOOR_THRESHOLD_SQL = f"""{_with(SCORED_CTE, RECALL_CTE)}
SELECT run_id, found, threshold, precision, recall, f1, tp, fp, fn, tn FROM recall_pick"""

PRECISION_CTE = """
precision_pick AS (
  SELECT o.run_id, s.threshold IS NOT NULL AS found, s.threshold,
         coalesce(s.precision, (SELECT m.precision FROM sweep m WHERE m.run_id = o.run_id
                                ORDER BY m.threshold DESC LIMIT 1)) AS precision,
         s.recall, s.tp::BIGINT AS tp, s.fp::BIGINT AS fp,
         (SELECT max(m.precision) FROM sweep m WHERE m.run_id = o.run_id) AS max_precision
  FROM totals o
  LEFT JOIN (
    SELECT * FROM (
      SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY threshold ASC) AS rk
      FROM sweep WHERE precision >= 0.9e0
    ) WHERE rk = 1
  ) s USING (run_id)
)"""

PRECISION_FLOOR_THRESHOLD_SQL = f"""{_with(SCORED_CTE, PRECISION_CTE)}
SELECT run_id, found, threshold, precision, recall, tp, fp, max_precision FROM precision_pick"""

THRESHOLD_REPORT_SQL = f"""{_with(SCORED_CTE, AUC_CTE, BEST_F1_CTE, RECALL_CTE, PRECISION_CTE)}
SELECT o.run_id, b.threshold AS best_f1, r.threshold AS recall_08, p.threshold AS precision_09,
       a.roc_auc, a.pr_auc
FROM totals o
LEFT JOIN best b USING (run_id)
LEFT JOIN recall_pick r USING (run_id)
LEFT JOIN precision_pick p USING (run_id)
LEFT JOIN aucs a USING (run_id)"""
