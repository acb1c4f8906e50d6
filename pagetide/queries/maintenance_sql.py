"""DuckDB reference SQL for the maintenance queries. New surrogate keys are null because SQL cannot predict them."""

from pagetide.queries.shared_sql import DIRECTORY_CTE, VIEW_COUNT_COLUMNS

DELETIONS_CTE = """
deleted_projects AS (
    SELECT id FROM dim_project WHERE id IN (SELECT project_id FROM key_changes WHERE change_kind = 'delete')
), deleted_pages AS (
    SELECT id FROM dim_page
    WHERE id IN (SELECT page_id FROM key_changes WHERE change_kind = 'delete') OR project_id IN (FROM deleted_projects)
)"""

MEMBERS_AFTER_DELETE = f"""
WITH {DELETIONS_CTE}
SELECT 'dim_project' AS table_name, id AS member_id, 1::BIGINT AS row_count
FROM dim_project ANTI JOIN deleted_projects USING (id)
UNION ALL SELECT 'dim_page', id, 1 FROM dim_page ANTI JOIN deleted_pages USING (id)
UNION ALL SELECT 'fact_views', page_id, count(*) FROM fact_views ANTI JOIN deleted_pages ON page_id = id
GROUP BY page_id
"""


def _accepted_rekeys_sql(dimension: str) -> str:
    return f"""(
        SELECT * FROM (
            SELECT {dimension}_id AS old_id, arg_max(new_{dimension}_id, change_id) AS new_id FROM key_changes
            WHERE change_kind = 'rekey' AND new_{dimension}_id IS NOT NULL
              AND {dimension}_id IN (SELECT id FROM dim_{dimension})
            GROUP BY ALL
        ) WHERE new_id NOT IN (SELECT id FROM dim_{dimension}) QUALIFY count(*) OVER (PARTITION BY new_id) = 1)"""


PAGES_AFTER_REKEY = f"""
WITH page_moves AS {_accepted_rekeys_sql("page")}, project_moves AS {_accepted_rekeys_sql("project")}, facts AS (
    SELECT coalesce(new_id, page_id) AS page_id, count(*) AS fact_rows
    FROM fact_views LEFT JOIN page_moves ON old_id = page_id GROUP BY ALL
), moved AS (
    SELECT id AS old_page_id, coalesce(p.new_id, id) AS page_id, coalesce(j.new_id, project_id) AS project_id
    FROM dim_page LEFT JOIN page_moves p ON p.old_id = id LEFT JOIN project_moves j ON j.old_id = project_id
)
SELECT moved.*, coalesce(fact_rows, 0) AS fact_rows FROM moved LEFT JOIN facts USING (page_id)
"""

PAGES_REGISTERED_AFTER_DELETE = f"""
WITH {DIRECTORY_CTE}, {DELETIONS_CTE}
SELECT DISTINCT project, article, d.page_id AS old_page_id, CASE WHEN gone.id IS NULL THEN d.page_id END AS page_id,
       CASE WHEN d.page_id IS NULL THEN 'new' WHEN gone.id IS NULL THEN 'kept' ELSE 'recreated' END AS outcome
FROM tracked_pages LEFT JOIN directory d USING (project, article) LEFT JOIN deleted_pages gone ON gone.id = d.page_id
WHERE project IS NOT NULL AND article IS NOT NULL
"""

FINAL_PAGE_IDS = """
WITH RECURSIVE moves AS (
    SELECT change_id, page_id AS old_id, new_page_id AS new_id FROM key_changes
    WHERE change_kind = 'rekey' AND page_id IS NOT NULL AND new_page_id IS NOT NULL
), walk AS (
    SELECT id AS page_id, id AS current_id, NULL::BIGINT AS taken, 0 AS hops FROM dim_page
    UNION ALL
    SELECT page_id, arg_min(new_id, change_id), min(change_id), hops + 1
    FROM walk JOIN moves ON old_id = current_id WHERE taken IS NULL OR change_id > taken GROUP BY page_id, hops
)
SELECT *, count(*) OVER (PARTITION BY final_page_id) > 1 AS collides
FROM (SELECT page_id, arg_max(current_id, hops) AS final_page_id, max(hops) AS hops FROM walk GROUP BY page_id)
"""

DEDUPED_FACT = f"""
SELECT page_id, view_date, {VIEW_COUNT_COLUMNS}, count(*) OVER (PARTITION BY page_id, view_date) AS copies
FROM fact_views WHERE page_id IS NOT NULL AND view_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY page_id, view_date
    ORDER BY all_access_views DESC NULLS LAST, desktop_views DESC NULLS LAST,
             mobile_web_views DESC NULLS LAST, mobile_app_views DESC NULLS LAST) = 1
"""
