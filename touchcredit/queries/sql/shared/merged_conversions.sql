-- uses: conversion_deliveries
SELECT * FROM (SELECT * FROM conversion_deliveries WHERE complete UNION ALL BY NAME SELECT * FROM conversions)
QUALIFY row_number() OVER (PARTITION BY conv_id ORDER BY delivery_id DESC NULLS LAST) = 1
