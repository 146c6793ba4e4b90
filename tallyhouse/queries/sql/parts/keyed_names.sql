-- The stored names in the form in which they are compared.
SELECT *, lower(rtrim(first_name, ' ')) AS name_key FROM stored_names
