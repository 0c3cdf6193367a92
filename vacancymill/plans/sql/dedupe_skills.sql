SELECT job_id,
       list_filter(skills, lambda name, place: name IS NOT NULL AND
           list_position(list_transform(skills, lambda other: lower(other)), lower(name)) = place
       ) AS skills
FROM silver_job_postings
