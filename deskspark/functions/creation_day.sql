-- The UTC day on which a row was created.
make_timestamp(epoch_us(created_at))::date
