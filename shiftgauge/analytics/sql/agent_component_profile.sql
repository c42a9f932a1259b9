-- Each agent's components with their evidence.
-- uses: default_scores, score_explanations
SELECT agent_id, component, component_score, contribution,
    component = top_component AS is_largest, evidence
FROM (
    SELECT agent_id, top_component,
        unnest(['workload', 'efficiency friction', 'customer tone', 'recovery context'])
            AS component,
        unnest(components) AS component_score, unnest(contributions) AS contribution,
        unnest([workload_explanation, efficiency_explanation, tone_explanation,
            recovery_explanation]) AS evidence
    FROM default_scores JOIN score_explanations USING (agent_id)
)
