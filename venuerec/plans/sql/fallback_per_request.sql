SELECT * FROM ${star_lists}
