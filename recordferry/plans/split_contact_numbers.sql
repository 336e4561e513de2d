-- Contact cell split at '; ', ', ' or '/', parts untrimmed, empties kept.
SELECT src_ord, regexp_split_to_array(ContactNumber, '; |, |/') AS parts
FROM client
