-- Names holding the precomposed lower-case n with tilde (U+00F1).
SELECT src_ord, coalesce(contains(ClientName, chr(241)), false) AS with_enye FROM client
