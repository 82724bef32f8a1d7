SELECT * FROM conversions WHERE conv_date BETWEEN '2024-02-01' AND '2024-02-14'
