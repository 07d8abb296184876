-- Number of page-view records.
SELECT count(*) AS total FROM page_views
