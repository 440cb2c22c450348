-- Region, province and district stripped and upper-cased.
SELECT * REPLACE (upper(regexp_replace(region, '^\s+|\s+$', '', 'g')) AS region, upper(regexp_replace(province, '^\s+|\s+$', '', 'g')) AS province, upper(regexp_replace(district, '^\s+|\s+$', '', 'g')) AS district) FROM visits
