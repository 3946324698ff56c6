-- A row's resolution time.
(epoch_us(resolved_at) - epoch_us(created_at)) / 1e6
