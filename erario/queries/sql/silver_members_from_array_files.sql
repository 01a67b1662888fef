WITH $lake_members
FROM lake_members
