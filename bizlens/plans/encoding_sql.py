"""SQL statements of the cohort encodings, for comparison with another engine."""

_ENCODED = """
SELECT business_id,
  coalesce(attributes.AcceptsInsurance, 'Missing') AS "AcceptsInsurance",
  coalesce(attributes.Alcohol, 'Missing') AS "Alcohol",
  coalesce(attributes.BikeParking, 'Missing') AS "BikeParking",
  coalesce(attributes.BusinessAcceptsCreditCards, 'Missing') AS "BusinessAcceptsCreditCards",
  coalesce(attributes.ByAppointmentOnly, 'Missing') AS "AppOnly",
  coalesce(attributes.Caters, 'Missing') AS "Caters",
  coalesce(attributes.DietaryRestrictions, 'Missing') AS "Restriction",
  coalesce(attributes.DriveThru, 'Missing') AS "Drivethru",
  coalesce(attributes.HappyHour, 'Missing') AS "HappyHour",
  coalesce(attributes.Open24Hours, 'Missing') AS "24/7",
  coalesce(attributes.OutdoorSeating, 'Missing') AS "OutdoorSeating",
  coalesce(attributes.RestaurantsCounterService, 'Missing') AS "CounterService",
  coalesce(attributes.RestaurantsReservations, 'Missing') AS "Reservation",
  coalesce(attributes.RestaurantsTableService, 'Missing') AS "TableService",
  coalesce(state, 'Missing') AS "state"
FROM business
WHERE NOT TRY_CAST(coalesce(attributes.RestaurantsDelivery, 'False') AS BOOLEAN)
  AND NOT TRY_CAST(coalesce(attributes.RestaurantsTakeOut, 'False') AS BOOLEAN)
"""

ENTITY_ONE_HOT_SQL = f"""
UNPIVOT ({_ENCODED}) ON COLUMNS(* EXCLUDE (business_id)) INTO NAME attribute VALUE level
"""

ATTRIBUTE_LEVELS_SQL = f"""
WITH c AS ({ENTITY_ONE_HOT_SQL})
SELECT attribute, level, count(*) AS n_businesses,
       CAST(row_number() OVER (PARTITION BY attribute ORDER BY level COLLATE "binary") AS INTEGER) AS position
FROM c GROUP BY attribute, level
"""

ROW_INDEX_SQL = f"""
SELECT business_id, row_number() OVER (ORDER BY business_id) AS row_index FROM ({_ENCODED})
"""

BUSINESS_COHORT_SQL = """
SELECT business_id,
  CAST(CASE WHEN categories IS NULL THEN -1 ELSE len(string_split(categories, ',')) END AS INTEGER)
    AS num_of_categories,
  coalesce(attributes.AcceptsInsurance, 'Missing') AS "AcceptsInsurance",
  coalesce(attributes.Alcohol, 'Missing') AS "Alcohol",
  coalesce(attributes.BikeParking, 'Missing') AS "BikeParking",
  coalesce(attributes.BusinessAcceptsCreditCards, 'Missing') AS "BusinessAcceptsCreditCards",
  coalesce(attributes.ByAppointmentOnly, 'Missing') AS "AppOnly",
  coalesce(attributes.Caters, 'Missing') AS "Caters",
  coalesce(attributes.DietaryRestrictions, 'Missing') AS "Restriction",
  coalesce(attributes.DriveThru, 'Missing') AS "Drivethru",
  coalesce(attributes.HappyHour, 'Missing') AS "HappyHour",
  coalesce(attributes.Open24Hours, 'Missing') AS "24/7",
  coalesce(attributes.OutdoorSeating, 'Missing') AS "OutdoorSeating",
  coalesce(attributes.RestaurantsCounterService, 'Missing') AS "CounterService",
  coalesce(attributes.RestaurantsReservations, 'Missing') AS "Reservation",
  coalesce(attributes.RestaurantsTableService, 'Missing') AS "TableService",
  coalesce(state, 'Missing') AS "state"
FROM business
WHERE NOT TRY_CAST(coalesce(attributes.RestaurantsDelivery, 'False') AS BOOLEAN)
  AND NOT TRY_CAST(coalesce(attributes.RestaurantsTakeOut, 'False') AS BOOLEAN)
"""
