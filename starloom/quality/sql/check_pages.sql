WITH ${objects}
SELECT entity, snapshot_ts, page_no, status, coalesce(page_fault, 'next_page_missing') AS problem
FROM (SELECT *, (document ->> '$.paging.next.after') AS announced FROM decoded_pages) page
WHERE page_fault IS NOT NULL
   OR announced IS NOT NULL AND NOT EXISTS (
          FROM crm_pages other
          WHERE other.entity = page.entity AND other.snapshot_ts = page.snapshot_ts
            AND other.page_no::VARCHAR = page.announced)
