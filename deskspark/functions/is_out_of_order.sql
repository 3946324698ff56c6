-- Whether a row's times are out of order.
coalesce(resolved_at < created_at OR updated_at < created_at OR resolved_at < updated_at, false)
