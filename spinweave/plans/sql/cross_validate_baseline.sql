-- uses: kfold_assign
WITH labelled AS (
    SELECT fold, type, scalar_coupling_constant AS label
    FROM train_pairs JOIN kfold_assign USING (id)
    WHERE isfinite(label)
), errors AS (
    SELECT fold, label - coalesce(
        (SELECT avg(label) FROM labelled o WHERE o.fold <> p.fold AND o.type = p.type),
        (SELECT avg(label) FROM labelled o WHERE o.fold <> p.fold)) AS error
    FROM labelled p
), folds AS (
    SELECT k::INT AS fold,
           (SELECT count(*) FROM labelled WHERE fold <> k) AS n_fit,
           (SELECT count(*) FROM labelled WHERE fold = k) AS n_scored,
           (SELECT sqrt(avg(error * error)) FROM errors WHERE fold = k) AS rmse
    FROM range(3) AS numbers (k)
)
SELECT *, avg(rmse) OVER () AS rmse_mean, stddev_pop(rmse) OVER () AS rmse_std FROM folds
