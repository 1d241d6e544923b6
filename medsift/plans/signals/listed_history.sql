-- The history with its reaction terms as listed, repeats included.
SELECT *, [trim(piece, ' ') FOR piece IN string_split(reactions, ';') IF trim(piece, ' ') <> '']
              AS terms
FROM (${derived_history})
