-- The restaurants that the preset search matches.
SELECT *
FROM ${listed}
WHERE contains(lower(categories), 'restaurant')
  AND contains(lower(categories), 'indian')
  AND contains(lower(city), 'quenmora')
  AND contains(lower(state), 'qz')
