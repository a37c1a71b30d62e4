"""Writers for the topic layout, snapshot tables and keyed tables, plus the
connector options for the broker and the two stores."""
