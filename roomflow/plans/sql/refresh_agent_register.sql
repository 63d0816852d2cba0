SELECT registration_number, agent_name, agent_code, position_code, certificate_number FROM agent_register
