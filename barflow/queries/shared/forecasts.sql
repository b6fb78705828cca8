-- Reads to_score(id, model_id, closes) and gives each full window's prediction.
model_nodes AS (SELECT model_id, unnest(nodes, recursive := true) FROM forecast_models),
scaled AS (
    SELECT id, model_id, base_score, [(closes[i] - centers[i]) / scales[i] FOR i IN range(1, 33)] AS z
    FROM to_score JOIN forecast_models USING (model_id)
    WHERE len(closes) = 32
),
descent AS (
    SELECT id, model_id, tree_no, node_no FROM scaled JOIN model_nodes USING (model_id) WHERE node_no = 0
    UNION ALL
    SELECT id, model_id, tree_no, CASE WHEN z[feature + 1] < threshold THEN below ELSE above END
    FROM descent JOIN model_nodes USING (model_id, tree_no, node_no) JOIN scaled USING (id, model_id)
    WHERE feature IS NOT NULL
),
forecasts AS (
    SELECT id, model_id, any_value(base_score) + sum(leaf) AS prediction
    FROM descent JOIN model_nodes USING (model_id, tree_no, node_no) JOIN forecast_models USING (model_id)
    GROUP BY id, model_id
)
