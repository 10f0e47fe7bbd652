SELECT victim_of, age, descent FROM victim
