WITH $clean_members
FROM clean_members
