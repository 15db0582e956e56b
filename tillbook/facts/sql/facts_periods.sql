-- The week and month of each selling day.
-- uses: exact_sales
SELECT DISTINCT day, week, month FROM exact_sales
