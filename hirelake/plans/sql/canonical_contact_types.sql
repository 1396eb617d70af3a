-- Canonical type number of every contact type: distinct trimmed (origem, descricao) pairs
-- numbered by their smallest id.
WITH t AS (
    SELECT dim_tipo_contato_id,
           regexp_replace(descricao, '^\s+|\s+$', '', 'g') AS descricao,
           regexp_replace(origem, '^\s+|\s+$', '', 'g') AS origem
    FROM contact_types
), pairs AS (
    SELECT origem, descricao, row_number() OVER (ORDER BY min(dim_tipo_contato_id)) AS contact_type_id
    FROM t GROUP BY origem, descricao
)
SELECT t.dim_tipo_contato_id, t.descricao, t.origem, p.contact_type_id::BIGINT AS contact_type_id
FROM t JOIN pairs p ON t.origem IS NOT DISTINCT FROM p.origem AND t.descricao IS NOT DISTINCT FROM p.descricao
