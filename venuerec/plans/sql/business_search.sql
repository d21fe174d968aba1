SELECT business_id, name, city, state, categories, stars FROM ${scope}
