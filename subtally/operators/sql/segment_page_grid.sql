-- Every configured segment with every configured page.
SELECT s.segment, s.segment_id, p.page, p.page_id FROM audience_segments s CROSS JOIN app_pages p
